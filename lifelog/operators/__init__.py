"""DataFrame-to-DataFrame jobs: cleaning, views and reports."""
