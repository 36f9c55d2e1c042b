"""Entity resolution for voter registrations, and detection of addresses with implausibly many registrations."""
