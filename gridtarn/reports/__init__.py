"""Reports on grid usage and reliability."""
