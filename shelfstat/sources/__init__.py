"""Reading inputs and stored tables, and tagging sectioned line listings."""
