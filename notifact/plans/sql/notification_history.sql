SELECT * FROM $state_periods
