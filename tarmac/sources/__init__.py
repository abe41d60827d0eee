"""Reading feeds into raw tables and publishing tables to the catalog."""
