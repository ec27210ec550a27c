"""DataFrame-to-DataFrame operators: staging, windows, marts, serving, quality."""
