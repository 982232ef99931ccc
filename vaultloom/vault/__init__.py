"""Define, load and audit Data Vault hubs, links and satellites."""
