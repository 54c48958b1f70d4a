"""Transform raw aircraft lists into a single clean, enriched and typed fleet table."""
