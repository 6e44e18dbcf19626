"""A fixed catalogue of reports for a chat assistant, which selects tools by name and never supplies its own query."""
