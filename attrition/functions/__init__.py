"""Column-expression helpers: flags, safe arithmetic, tree compilation."""
