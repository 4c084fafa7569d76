"""plans of plancast."""
