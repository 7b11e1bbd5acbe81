"""Text-to-SQL generation and monitoring for questions about the dashboard."""
