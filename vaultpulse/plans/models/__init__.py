"""Models fitted to the fleet: lifetimes, health profiles, failure risk and temperature imputation."""
