"""Campaign experiments: control group sampling, validation and lift measurement."""
