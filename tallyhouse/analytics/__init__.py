"""Business analyses. Most aggregate the sale facts from ``analytics.facts`` into a summary."""
