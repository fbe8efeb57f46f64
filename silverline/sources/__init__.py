"""Reading landed tables and API pages; writing layers; catalog reports."""
