"""Column expressions used by the operators: parsing, text tests, grid cells,
spherical geometry and datum shifts. All are built-in Spark expressions, so they
run inside whole-stage code generation."""
