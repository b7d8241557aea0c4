"""DataFrame transformations used to build the searches and analyses."""
