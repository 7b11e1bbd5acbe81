"""Statistical models of countries' current grades."""
