"""Jobs: named queries over a folder of tables, and pipelines that write results."""
