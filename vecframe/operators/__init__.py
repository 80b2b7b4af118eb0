"""Statistics, whole-column transforms, relational helpers and regression operators."""
