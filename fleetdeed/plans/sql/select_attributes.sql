-- uses: batch_search
WITH chosen AS (
    SELECT request_id, coalesce(response_attributes, []) AS paths,
           len(paths) = 0 OR 'metadata' IN paths AS machine,
           machine OR 'metadata.makeInfo' IN paths AS make,
           len(paths) = 0 OR 'ownership' IN paths AS holder,
           'ownership.dealerAssociation' AS link_path, holder OR link_path IN paths AS link
    FROM search_requests
)
SELECT request_id, position,
       if(machine OR 'metadata.serialNumber' IN paths, serial_number, NULL) AS serial_number,
       if(make OR 'metadata.makeInfo.code' IN paths, make_code, NULL) AS make_code,
       if(make OR 'metadata.makeInfo.name' IN paths, make_name, NULL) AS make_name,
       if(machine OR 'metadata.model' IN paths, model, NULL) AS model,
       if(machine OR 'metadata.modelYear' IN paths, model_year, NULL) AS model_year,
       if(machine OR 'metadata.assetName' IN paths, asset_name, NULL) AS asset_name,
       if(link OR link_path || '.dealerCode' IN paths, dealer_code, NULL) AS dealer_code,
       if(link OR link_path || '.dealerName' IN paths, dealer_name, NULL) AS dealer_name,
       if(link OR link_path || '.dcn' IN paths, dcn, NULL) AS dcn,
       if(link OR link_path || '.dcnName' IN paths, dcn_name, NULL) AS dcn_name,
       if(holder OR 'ownership.ccid' IN paths, ccid, NULL) AS ccid,
       if(holder OR 'ownership.ccidName' IN paths, ccid_name, NULL) AS ccid_name,
       if(link OR link_path || '.dcnOwnershipType' IN paths
          OR link_path || '.dcnOwnershipType.code' IN paths, ownership_type, NULL)
           AS ownership_type,
       if(link OR link_path || '.dcnRelationStatus' IN paths
          OR link_path || '.dcnRelationStatus.code' IN paths, status, NULL) AS status
FROM batch_search JOIN chosen USING (request_id)
