SELECT unnest(['plain', 'pivot']) AS layout, * FROM $export_wind_power
