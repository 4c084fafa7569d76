"""sources of plancast."""
