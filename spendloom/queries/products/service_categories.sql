-- The services whose name alone gives their category.
SELECT unnest(services) AS service_description, category
FROM (VALUES
    ('AI', ['AI Platform', 'Vertex AI', 'AutoML', 'Speech-to-Text', 'Text-to-Speech', 'Natural Language API',
            'Translation API', 'Dialogflow API', 'Gemini API']),
    ('Serverless', ['Kubernetes Engine', 'Cloud Functions', 'Cloud Run', 'App Engine', 'Firebase Hosting',
                    'Firebase App Hosting']),
    ('Storage', ['Cloud Storage', 'Filestore', 'Cloud Filestore']),
    ('Databases', ['Cloud SQL', 'Cloud Bigtable', 'Cloud Spanner', 'AlloyDB', 'Cloud Memorystore', 'Firestore',
                   'Datastore', 'Bigtable']),
    ('Security', ['Cloud Key Management Service (KMS)', 'Cloud Key Management Service', 'Security Command Center',
                  'Secret Manager', 'Cloud Armor', 'Identity Platform', 'Certificate Authority Service']),
    ('Networking', ['Networking', 'Virtual Private Cloud', 'Cloud DNS', 'Cloud Load Balancing', 'Cloud CDN',
                    'Cloud Interconnect', 'Cloud VPN', 'NAT Service', 'Network Connectivity Center'])
) AS listed (category, services)
