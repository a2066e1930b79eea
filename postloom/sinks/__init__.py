"""Writers that publish output atomically and never delete previous output."""
