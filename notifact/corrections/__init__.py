"""Jobs that apply record updates: test results, outcomes and corrections."""
