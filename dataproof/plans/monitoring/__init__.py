"""Health, alerts, KPIs and the catalog."""
