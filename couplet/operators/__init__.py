"""DataFrame operators: pair joins, skew-aware joins, group statistics,
histograms, quantiles and fold assignment."""
