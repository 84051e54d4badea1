"""Complete batch jobs, one module per subject: weather readings, the
warehouse load of CSV deliveries, verse text, lyrics, people and hockey
reports, typed lines and image metadata."""
