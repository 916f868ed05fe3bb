"""Multi-stage jobs: the gated warehouse build, its resume, incremental merges."""
