"""streaming of plancast."""
