"""Road-injury jobs composed from the generic operators."""
