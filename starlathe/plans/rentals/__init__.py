"""Sales star schema, revenue reports and OLAP cube for a film rental chain."""
