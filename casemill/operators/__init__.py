"""Generic DataFrame transformations, parameterised by column names and rules."""
