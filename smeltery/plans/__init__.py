"""The batch jobs that build Bronze, Silver and Gold, and the daily pipeline that orchestrates them."""
