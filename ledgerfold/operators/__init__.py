"""Reusable relational building blocks: version visibility, interval joins, numbering."""
