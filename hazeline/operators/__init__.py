"""DataFrame operators that Spark does not provide, designed to handle data skew from hot keys."""
