"""End-to-end loads that publish, export or update the star schema."""
