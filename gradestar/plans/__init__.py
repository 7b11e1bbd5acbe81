"""Query plans that transform raw sheets into ratings, the star schema and downstream reports."""
