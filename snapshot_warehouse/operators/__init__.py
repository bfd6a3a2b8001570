"""DataFrame-to-DataFrame operators: staging checks, dimension moves, audit reports and metrics."""
