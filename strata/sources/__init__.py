"""Where data comes from and where it goes: feeds, landing files, the store."""
