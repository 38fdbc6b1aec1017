"""Published datasets for the sales dashboard and their full-refresh jobs."""
