"""Platform-wide monitoring: check history, health, the catalog and model usage."""
