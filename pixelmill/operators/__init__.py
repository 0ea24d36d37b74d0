"""DataFrame operators: featurizers, distributed model fitting, scoring and reports."""
