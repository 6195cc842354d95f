"""Transit times, parcel damage and carrier risk."""
