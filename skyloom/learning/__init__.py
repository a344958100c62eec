"""Models that impute missing catalogue data. Each is trained on a split and can be evaluated."""
