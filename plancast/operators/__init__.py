"""operators of plancast."""
