"""Generic DataFrame operators, independent of the registry schema; callers pass column names."""
