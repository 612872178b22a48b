"""Treatment effect estimation: matching, natural experiments, subgroup analysis and meta-learners."""
