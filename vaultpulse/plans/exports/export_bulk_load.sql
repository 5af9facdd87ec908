WITH lines AS (${split_export_lines}),
headers AS (SELECT file_name, [replace(name, ' ', '_') FOR name IN fields] AS names FROM lines WHERE is_header)
SELECT file_name,
       line_no,
       nullif(fields[list_position(names, 'date')], '') AS date,
       nullif(fields[list_position(names, 'serial_number')], '') AS serial_number,
       nullif(fields[list_position(names, 'model')], '') AS model,
       nullif(fields[list_position(names, 'failure')], '') AS failure,
       nullif(fields[list_position(names, 'vault_id')], '') AS vault_id,
       nullif(fields[list_position(names, 's1_read_error_rate')], '') AS s1_read_error_rate,
       nullif(fields[list_position(names, 's2_throughput_performance')], '') AS s2_throughput_performance,
       nullif(fields[list_position(names, 's3_spin_up_time')], '') AS s3_spin_up_time,
       nullif(fields[list_position(names, 's4_start_stop_count')], '') AS s4_start_stop_count,
       nullif(fields[list_position(names, 's5_reallocated_sector_count')], '') AS s5_reallocated_sector_count,
       nullif(fields[list_position(names, 's7_seek_error_rate')], '') AS s7_seek_error_rate,
       nullif(fields[list_position(names, 's8_seek_time_performance')], '') AS s8_seek_time_performance,
       nullif(fields[list_position(names, 's9_power_on_hours')], '') AS s9_power_on_hours,
       nullif(fields[list_position(names, 's10_spin_retry_count')], '') AS s10_spin_retry_count,
       nullif(fields[list_position(names, 's12_power_cycle_count')], '') AS s12_power_cycle_count,
       nullif(fields[list_position(names, 's173_wear_leveling_count')], '') AS s173_wear_leveling_count,
       nullif(fields[list_position(names, 's174_unexpected_power_loss_count')], '') AS s174_unexpected_power_loss_count,
       nullif(fields[list_position(names, 's183_sata_downshift_count')], '') AS s183_sata_downshift_count,
       nullif(fields[list_position(names, 's187_reported_uncorrectable_errors')], '')
           AS s187_reported_uncorrectable_errors,
       nullif(fields[list_position(names, 's188_command_timeout')], '') AS s188_command_timeout,
       nullif(fields[list_position(names, 's189_high_fly_write_')], '') AS s189_high_fly_write_,
       nullif(fields[list_position(names, 's190_airflow_temperature_cel')], '') AS s190_airflow_temperature_cel,
       nullif(fields[list_position(names, 's191_g_sense_error_rate')], '') AS s191_g_sense_error_rate,
       nullif(fields[list_position(names, 's192_power_off_retract_count')], '') AS s192_power_off_retract_count,
       nullif(fields[list_position(names, 's193_load_unload_cycle_count')], '') AS s193_load_unload_cycle_count,
       nullif(fields[list_position(names, 's194_temperature_celsius')], '') AS s194_temperature_celsius,
       nullif(fields[list_position(names, 's195_hardware_ecc_recovered')], '') AS s195_hardware_ecc_recovered,
       nullif(fields[list_position(names, 's196_reallocated_event_count')], '') AS s196_reallocated_event_count,
       nullif(fields[list_position(names, 's197_current_pending_sector')], '') AS s197_current_pending_sector,
       nullif(fields[list_position(names, 's198_offline_uncorrectable')], '') AS s198_offline_uncorrectable,
       nullif(fields[list_position(names, 's199_udma_crc_error_count')], '') AS s199_udma_crc_error_count,
       nullif(fields[list_position(names, 's200_multi_zone_error_rate')], '') AS s200_multi_zone_error_rate,
       nullif(fields[list_position(names, 's220_disk_shift')], '') AS s220_disk_shift,
       nullif(fields[list_position(names, 's222_loaded_hours')], '') AS s222_loaded_hours,
       nullif(fields[list_position(names, 's223_load_retry_count')], '') AS s223_load_retry_count,
       nullif(fields[list_position(names, 's226_load_in_time')], '') AS s226_load_in_time,
       nullif(fields[list_position(names, 's240_head_flying_hours')], '') AS s240_head_flying_hours,
       nullif(fields[list_position(names, 's241_total_lbas_written')], '') AS s241_total_lbas_written,
       nullif(fields[list_position(names, 's242_total_lbas_read')], '') AS s242_total_lbas_read
FROM lines JOIN headers USING (file_name)
WHERE NOT is_header AND len(fields) = len(names)
