"""Weather models, reports, checks and analyses as DataFrame plans."""
