"""Input tables, uploaded files and the shared working folder."""
