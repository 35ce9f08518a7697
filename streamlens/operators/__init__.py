"""DataFrame -> DataFrame building blocks. None of them collects data to the
driver; each is a declarative plan that Catalyst optimises as a whole."""
