SELECT team_id, player_id, player_name, injury_flag, suspension_flag, valid_from FROM roster_availability WHERE valid_to IS NULL
