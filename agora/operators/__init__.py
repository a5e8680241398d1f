"""Distributed building blocks: global ranking without a single-partition
window, top-k helpers, Gini coefficients and distinct-count sketches."""
