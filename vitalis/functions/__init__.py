"""Column builders: text cleaning, rule classifiers and ratios."""
