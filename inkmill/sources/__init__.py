"""Input tables, file formats and output folders."""
