"""Writers: the ride topic."""
