"""DataFrame-to-DataFrame operators. Each works the same on a bounded table and on a micro-batch."""
