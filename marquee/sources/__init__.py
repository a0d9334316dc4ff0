"""Reading and storing catalogue tables: raw tables, named stage tables, TSV files."""
