"""Models fitted to the revision history: forecasts, risks, clusters and nowcasts."""
