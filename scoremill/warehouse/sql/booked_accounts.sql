FROM {{current_accounts}} JOIN {{current_applications}} USING (application_id)
