"""Multi-step jobs that publish the datasets, keep them up to date and refresh the dashboard."""
