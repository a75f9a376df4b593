"""DataFrame-to-DataFrame operators of the fire/weather study."""
