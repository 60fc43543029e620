"""Command-line interface with one subcommand per job, configured through options or environment variables."""
