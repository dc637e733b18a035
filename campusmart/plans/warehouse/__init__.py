"""Load the star schema: six dimension tables and three fact tables."""
