"""DataFrame operators: lineage, cleansing, de-duplication, profiling,
quality checks, features, evaluation, training and registry history."""
